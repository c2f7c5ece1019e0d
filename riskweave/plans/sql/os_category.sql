-- System code as a category label; 'nan' when missing.
SELECT uid, split, day, os, coalesce(CAST(os AS VARCHAR), 'nan') AS os_text FROM op_log
