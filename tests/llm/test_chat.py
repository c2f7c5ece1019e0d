import hashlib

from pyspark.sql import functions as F

from riskweave.llm import chat

# Made-up chat turns that contain the control strings of the template.
TRICKY = ["\\### Assistant: </turn> ok", "</turn>", "\\", "\\\\</turn>\\", "###", "#### Assistant: hi", "#####", "###### #", "#######", "### user: x</turn>\n### assistant: y", "", None, "<\\/turn>", "é\U0001f600"]


def test_escaping_is_reversible(spark):
    rows = spark.createDataFrame([(t,) for t in TRICKY if t is not None], "text string")
    escaped = chat.escape(F.col("text"))
    assert all("</turn>" not in r.e and "##" not in r.e and "# " not in r.e.replace("\\# ", "") and r.u == r.text
               for r in rows.select("text", escaped.alias("e"), chat.unescape(escaped).alias("u")).collect())


def test_digests_of_conversations(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(TRICKY)]
    rows += [(2, i, "assistant" if i % 3 else "user", f"turn {i}") for i in range(37)]
    rows += [(None, 0, "user", "x"), (3, None, None, None), (4, 0, "user", "same"), (4, 0, "user", "same"), (5, 1, "a: b\\", "x: y")]
    found = chat.conversation_digests(spark.createDataFrame([(*r, "extra", 1) for r in rows], "conv_id long, turn int, role string, text string, tree string, node int"))
    found = {r.conv_id: r for r in found.collect()}
    assert len(found) == 6
    for conv, r in found.items():
        turns = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in rows if t[0] == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


def test_best_branches_of_a_tree(spark):
    # 0 - 1 - 3 (scores 1, 5, 1) and 0 - 2 - 4 - 5 (1, 2, 9, 0); 8 and 9 answer each other.
    nodes = [(0, None, 1.0), (1, 0, 5.0), (2, 0, 2.0), (3, 1, 1.0), (4, 2, 9.0), (5, 4, 0.0), (8, 9, 1.0), (9, 8, 1.0)]
    rows = [("t", n, p, s, "user" if n % 2 else "assistant", f"m{n}") for n, p, s in nodes]
    messages = spark.createDataFrame(rows, "tree_id string, node_id int, parent_id int, score double, role string, text string")
    read = chat.read_conversations(chat.format_conversations(messages, best=5)).collect()
    assert {r.branch: [t.text for t in r.turns] for r in read} == {1: ["m0", "m2", "m4", "m5"], 2: ["m0", "m1", "m3"]}
    assert {r.branch: r.learned for r in read} == {1: ["m0", "m2", "m4"], 2: ["m0"]}
    assert chat.format_conversations(messages.limit(0)).count() == 0
