"""Small public helpers: SQL views, first rows, the random split and a fitted model's sorted weights."""

from pyspark.sql import functions as F

from formhound.operators import clean, model, ordering
from formhound.sources.tables import sql_view


def test_sql_view_and_first_rows(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "pdf_id long, g int")
    out = sql_view(df, "docs_view", "SELECT g, count(*) AS n FROM docs_view GROUP BY g ORDER BY g")
    assert [tuple(r) for r in out.collect()] == [(0, 10), (1, 10), (2, 10)]
    head = ordering.first_rows(df, 4, [F.desc("g"), F.asc("pdf_id")]).collect()
    assert [r.pdf_id for r in head] == [2, 5, 8, 11]


def test_random_split_covers_every_row(spark):
    df = spark.range(1000).select(F.col("id").alias("pdf_id"))
    train, test = clean.random_train_test_split(df)
    a = {r[0] for r in train.collect()}
    b = {r[0] for r in test.collect()}
    assert not a & b and len(a | b) == 1000


def test_fitted_model_sorted_weights(spark):
    # made-up documents: form-like text is the positive class
    rows = [(i, ("application form signature date name " if i % 4 == 0 else "council meeting budget report ") * 3,
             int(i % 4 == 0)) for i in range(40)]
    df = spark.createDataFrame(rows, "pdf_id long, text string, label int")
    fitted = model.fit(df, ["the"], num_features=64, min_doc_freq=1)
    ranked = model.sorted_coefficients(fitted).collect()
    assert [r.position for r in ranked] == list(range(1, 65))
    values = [(r.coefficient, r.bucket) for r in ranked]
    assert values == sorted(values)
    probs = {r.pdf_id: r.prob for r in model.predict(fitted, df).collect()}
    assert min(probs[i] for i in range(0, 40, 4)) > max(probs[i] for i in range(40) if i % 4)
