"""Where jobs write: explicit folder, configured folder, checkpoint folder."""

from ledgerlake.session import output_root, shared_dir, source_output_root


def test_output_locations(spark):
    previous = spark.conf.get("spark.ledgerlake.outputDir", None)
    try:
        assert output_root(spark, "/x/y/") == "/x/y"
        spark.conf.set("spark.ledgerlake.outputDir", "/data/out/")
        assert output_root(spark) == "/data/out"
        a = source_output_root(spark, "/tables/one")
        b = source_output_root(spark, "/tables/one/")
        c = source_output_root(spark, "/tables/two")
        assert a == b != c and a.startswith("/data/out/")
        spark.conf.unset("spark.ledgerlake.outputDir")
        assert output_root(spark) == f"{shared_dir(spark)}/ledgerlake"
    finally:
        if previous:
            spark.conf.set("spark.ledgerlake.outputDir", previous)
