"""How tables with a folder for each value are written."""


def test_rows_for_a_few_sinks_are_not_sorted_to_be_written(spark, workdir):
    spark.sql(f"create table sink_rows (n long, sink_id string) using parquet partitioned by (sink_id) location '{workdir}/rows'")
    plan = spark.sql("explain insert into sink_rows select id, cast(id % 5 as string) from range(10)").first()[0]
    spark.sql("drop table sink_rows")
    assert "WriteFiles" in plan and "Sort" not in plan
