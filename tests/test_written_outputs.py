"""Side outputs that named jobs write: report text, clean and quarantine tables, rejects."""

import re

from pyspark.sql import functions as F

from matchmood.plans import model_jobs, post_jobs, window_jobs


def test_window_report_files(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    windows = window_jobs.write_window_report(spark, tables, f"{scratch}/report")
    report = [r.value for r in spark.read.text(f"{scratch}/report/report").collect()]
    assert sorted(report) == sorted(r.line for r in windows.collect())
    assert all(re.fullmatch(r"Positive: \d+ Negative:\d+ Neutral:\d+", line) for line in report)
    post_lines = spark.read.text(f"{scratch}/report/posts")
    distinct = spark.read.parquet(f"{tables}/posts.parquet").select("id").distinct().count()
    assert post_lines.count() == distinct
    assert post_lines.where(~F.col("value").rlike(r"^Tweet:.* \t Pos:[01]\t Neg:[01]\t Neutral:[01]$")).count() == 0


def test_validated_posts_split(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    quarantine = post_jobs.write_validated_posts(spark, tables, f"{scratch}/validated")
    clean = spark.read.parquet(f"{scratch}/validated/clean")
    posts = spark.read.parquet(f"{tables}/posts.parquet")
    flagged_rows = posts.count() - clean.count()
    assert flagged_rows > 0 and quarantine.count() >= flagged_rows
    assert clean.where(F.col("text").isNull() | F.col("user.id").isNull()
                       | (F.col("received_at") < F.col("created_at"))).count() == 0


def test_vector_rejects_reported(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    vectors = model_jobs.write_parsed_vectors(spark, tables, f"{scratch}/vectors")
    rejects = spark.read.parquet(f"{scratch}/vectors/rejects")
    lines = spark.read.parquet(f"{tables}/vector_lines.parquet")
    assert vectors.count() + rejects.count() == lines.count()
    assert set(rejects.columns) >= {"file", "line_no"}
