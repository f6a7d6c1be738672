"""Operators that give back their input keep columns that are named like their own."""

from formhound.llm import exact_dedup, near_dedup, personal_data

OWN = ["_key", "_stays", "_n", "_place", "_gone", "_spans", "_taken", "_large"]


def test_clashing_columns_stay(spark):
    rows = [(1, "one two three four five six", *"abcdefgh"), (2, "one two three four five six", *"hgfedcba"), (3, "mail me@made-up.example", *"xxxxxxxx")]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'{c} string' for c in OWN)}")
    for operator, left in ((exact_dedup.drop_copies, {2, 3}), (near_dedup.drop_near_copies, {1, 3}), (personal_data.sanitise, {1, 2, 3})):
        got = operator(docs)
        assert got.columns == docs.columns
        assert {r.doc_id: r[2:] for r in got.collect()} == {r[0]: r[2:] for r in rows if r[0] in left}
