from docketlake.llm.ranking import number_within


def test_rows_of_every_group_are_numbered_without_gaps(spark):
    rows = [(g, i) for g, n in (("hot", 500), ("b", 3), (None, 4), ("one", 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, id long")
    got = number_within(df, ["g"], ["id"], "place", slices=8).collect()
    for g, n in (("hot", 500), ("b", 3), (None, 4), ("one", 1)):
        assert sorted(r.place for r in got if r.g == g) == list(range(n))
