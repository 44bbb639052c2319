"""Session settings that jobs change for a while."""

from crmpulse.session import text_batches


def test_text_batches_are_small_and_end_with_the_job(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    sizes = lambda: max(r.n for r in spark.range(0, 5000, 1, 1).mapInPandas(lambda b: (x.assign(n=len(x))[["n"]] for x in b), "n long").collect())
    with text_batches(spark, 700):
        assert sizes() == 700
    assert spark.conf.get(name) == usual and sizes() > 700
