"""DuckDB SQL equivalents of the label encoding and class weight queries."""

ENCODE_LABELS = """
SELECT row_id, v1 AS class_name,
       if(v1 IS NULL, NULL, dense_rank() OVER (ORDER BY v1 NULLS LAST) - 1)::INT AS label
FROM sms_raw
"""

LABEL_MAP = (
    f"SELECT DISTINCT class_name, label FROM ({ENCODE_LABELS}) WHERE label IS NOT NULL"
)

CLASS_WEIGHTS = """
SELECT row_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
           AS weight
FROM feature_rows
WHERE split_name = 'train'
"""
