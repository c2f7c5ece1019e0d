-- Every model score as read back from its model's headed uid,tag file.
SELECT model, uid, score AS tag FROM model_scores
