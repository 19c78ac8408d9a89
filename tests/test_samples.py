"""De-duplication of samples by their ids."""

from pyspark.sql import functions as F

from pipewright.sources import samples


def test_only_repeated_ids_are_shuffled_whole(spark, monkeypatch):
    ids = [*range(50), *range(0, 50, 7), 3, 3, None, None]
    raw = spark.createDataFrame([(i, f"set {i}") for i in ids], "sample_id long, dataset string")
    wanted = sorted(map(tuple, raw.distinct().collect()), key=str)
    whole = []
    monkeypatch.setattr(samples, "distinct_samples", lambda rows: whole.append(rows.count()) or rows.dropDuplicates(["sample_id"]))
    assert sorted(map(tuple, samples.distinct_by_id(raw).collect()), key=str) == wanted
    assert whole == [raw.where(F.col("sample_id").isNull() | (F.col("sample_id") % 7 == 0) | (F.col("sample_id") == 3)).count()]
    monkeypatch.setattr(samples, "MOST_REPEATED", 1)
    assert sorted(map(tuple, samples.distinct_by_id(raw).collect()), key=str) == wanted
    assert whole[-1] == len(ids)
