from pyspark.sql import functions as F

from awardlens.llm import warc_fixity


def test_damage_is_located(spark):
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", f"<p>é {i}</p>" * (i % 5000)) for i in range(600)], "id long, url string, html string")
    record = warc_fixity.warc_record(F.col("id"), F.col("url"), F.col("html"))
    hashed = pages.select("id", F.octet_length(record).cast("long").alias("length"), F.sha2(record.cast("binary"), 256).alias("hash"))
    placed = warc_fixity.laid_out(hashed, 3).cache()
    # A second copy with deliberate damage.
    copy = placed.where("id != 30").withColumn("hash", F.when(F.col("id").isin(77, 599), "0").otherwise(F.col("hash")))
    extra = placed.where("id = 5").withColumns({"archive": F.lit(9)})
    found = warc_fixity.damaged_records(placed, copy.unionByName(extra)).join(placed.select("id", "archive", "offset"), ["archive", "offset"], "left")
    assert {(r.id, r.damage) for r in found.collect()} == {(30, "missing"), (77, "changed"), (599, "changed"), (None, "added")}
    assert warc_fixity.damaged_records(placed, placed).count() == 0
    placed.unpersist()


def test_records_follow_one_another(spark):
    rows = spark.createDataFrame([(i, 10 + i, "h") for i in range(50)], "id long, length long, hash string")
    end = {}
    for r in warc_fixity.laid_out(rows, 4).orderBy("archive", "offset").collect():
        assert r.offset == end.get(r.archive, 0)
        end[r.archive] = r.offset + r.length


def test_record_length_and_odd_rows(spark):
    rows = spark.createDataFrame([(1, "http://a.org", "é"), (None, None, None)], "id long, url string, html string")
    text = warc_fixity.warc_record(F.col("id"), F.col("url"), F.col("html")).alias("r")
    first, second = (r.r for r in rows.select(text).collect())
    assert "Content-Length: 2\r\n\r\né\r\n\r\n" in first and "Content-Length: 0\r\n\r\n\r\n\r\n" in second
    empty = spark.createDataFrame([], "archive int, offset long, record string")
    hashes = warc_fixity.record_hashes(empty)
    assert warc_fixity.damaged_records(hashes, hashes).count() == 0
    one = warc_fixity.record_hashes(spark.createDataFrame([(0, 0, "x"), (0, 0, "x")], "archive int, offset long, record string"))
    assert [r.damage for r in warc_fixity.damaged_records(one, hashes).collect()] == ["missing"]
