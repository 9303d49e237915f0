"""Map(...) text archive: exact round trip, multi-line values, torn records."""

from pyspark.sql import functions as F

from matchmood.schemas import ARCHIVE_KEYS, RECORD_COLUMNS
from matchmood.sinks.archive import archive_records, write_archive
from matchmood.sources.archive import parse_records, read_archive_files, restore_archive_lines

RECORD_DDL = ("TweetID bigint, StatusCreatedAt string, Tweet string, Source string, UserID bigint, "
              "UserScreenName string, UserName string, UserFriendsCount int, UserFavouritesCount int, "
              "UserFollowersCount int, UserFollowersRatio float, UserTweetCount int, UserLang string, "
              "UserLocation string, UserTimeZone string, isRetweeted string, SentimentAnalyzed string, "
              "UserSupports string, match string")

# Made-up records; the second has a multi-line text holding commas, brackets and a key-like phrase.
RECORDS = [
    (1, "2026-03-14T06:17:26.000+0000", "plain text", "Web", 9, "fan9", "Fan 9", 20, 3, 5, 0.25, 7,
     "English", "Port Town, North", "N.A.", "No", "Neutral", "Neutral", "lionsvshawks"),
    (2, "2026-03-14T06:17:27.120+0000", "first line, (x)\nsecond -> line, Source -> fake", "Others", 10,
     "fan10", None, 0, 0, 4, float("inf"), 1, "Others", "", "UTC", "Yes", "MildlyPositive", "lions",
     "lionsvshawks"),
    (3, "2026-03-14T06:17:28.000+0000", None, "iPhone", 11, "fan11", "F", 0, 1, 0, float("nan"), 2,
     "Hindi", "N.A.", "N.A.", "No", "ExtremeNegative", "hawks", "sharksvscomets"),
    (4, "2026-03-14T06:17:29.000+0000", "tiny", "Web", 12, "f", "g", 3000, 1, 1, 1e-4, 2,
     "Hindi", "x", "y", "No", "Neutral", "Neutral", "sharksvscomets"),
]


def test_round_trip(spark, scratch):
    records = spark.createDataFrame(RECORDS, RECORD_DDL)
    write_archive(archive_records(records), f"{scratch}/archive")
    files = read_archive_files(spark, f"{scratch}/archive")
    restored = parse_records(files, ["file"])
    got = {r.TweetID: r for r in restored.collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[2].Tweet == "first line, (x)\nsecond -> line, Source -> fake"
    assert got[2].UserName == "N.A."  # null is archived as N.A. and stays text
    assert got[3].Tweet == "N.A."
    assert got[2].UserFollowersRatio == float("inf")
    assert got[3].UserFollowersRatio != got[3].UserFollowersRatio
    assert abs(got[4].UserFollowersRatio - 1e-4) < 1e-9
    for rid in (1, 4):
        original = dict(zip(RECORD_COLUMNS, RECORDS[rid - 1][:18]))
        back = got[rid].asDict()
        assert all(back[k] == original[k] or abs(back[k] - original[k]) < 1e-6 for k in RECORD_COLUMNS)
    folders = {f.split("/match=")[1].split("/")[0] for f in files.select("file").distinct().toPandas().file}
    assert folders == {"lionsvshawks", "sharksvscomets"}


def test_record_text_format(spark):
    records = spark.createDataFrame(RECORDS[3:], RECORD_DDL)
    text = archive_records(records).first().record
    assert text.startswith("Map(UserTweetCount -> 2, UserFavouritesCount -> 1, UserFriendsCount -> 3000, ")
    assert ", UserFollowersRatio -> 1.0E-4, " in text and text.endswith(", UserName -> g)")
    assert [k for k in ARCHIVE_KEYS if f"{k} -> " in text] == ARCHIVE_KEYS


def test_restore_from_lines_quarantines_torn_records(spark):
    records = spark.createDataFrame(RECORDS[:2], RECORD_DDL)
    texts = [r.record for r in archive_records(records).orderBy("TweetID").collect()]
    lines = ["leading junk"] + texts[0].split("\n") + texts[1].split("\n") + [texts[0][:60]]
    rows = [("part-00000", i + 1, line) for i, line in enumerate(lines)]
    # Same content again in a second file with line numbers far apart, to cross scan blocks.
    rows += [("part-00001", 10_000 * (i + 1), line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file string, line_no int, line string")
    typed, bad = restore_archive_lines(df)
    assert sorted((r.file, r.TweetID) for r in typed.collect()) == [
        ("part-00000", 1), ("part-00000", 2), ("part-00001", 1), ("part-00001", 2)]
    assert typed.where(F.col("TweetID") == 2).first().Tweet == RECORDS[1][2]
    torn = bad.collect()
    assert len(torn) == 2 and all(not r.record.endswith(")") for r in torn)
