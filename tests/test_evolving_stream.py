"""CSV files whose columns change from one run to the next."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.streaming.evolving import EvolvingIngest

NUMBER = (T.LongType(), lambda text: text.try_cast("bigint"))


def land(root, day: str, part: str, text: str) -> None:
    folder = root / "orders" / f"landing_day={day}" / f"landing_part={part}"
    folder.mkdir(parents=True)
    (folder / "part.csv").write_text(text)


def test_new_columns_and_misfits_are_kept_and_files_read_once(spark, tmp_path):
    landing, warehouse = tmp_path / "landing", str(tmp_path / "warehouse")
    (landing / "orders").mkdir(parents=True)
    ingest = lambda: EvolvingIngest(spark, str(landing), warehouse, "orders", {"id": NUMBER, "n": NUMBER}, most_columns=4)
    assert ingest().rows().isEmpty()
    land(landing, "2024-01-01", "a.csv", 'id,n\n1,2\n1,2\n,x y\n3,""\n')
    land(landing, "2024-01-01", "empty.csv", "id,n\n")
    ingest().run()
    assert ingest().schema().names == ["id", "n"]
    land(landing, "2024-01-02", "b.csv", 'note,n,id\n"two\nlines, ""quoted""",seven,four\n,,5\n')
    land(landing, "2024-01-02", "c.csv", "n,id\n6,7\n")
    ingest().run()
    ingest().run()
    assert ingest().schema().simpleString() == "struct<id:bigint,n:bigint,note:string>"
    got = [tuple(r) for r in ingest().rows().withColumn("SourceFile", F.substring_index("SourceFile", "/", -1)).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 2, None, None, "a.csv"), (1, 2, None, None, "a.csv"), (None, None, None, ["n=x y"], "a.csv"), (3, None, None, ["n="], "a.csv"),
        (None, None, 'two\nlines, "quoted"', ["n=seven", "id=four"], "b.csv"), (5, None, None, None, "b.csv"), (7, 6, None, None, "c.csv")], key=str)


def test_too_many_columns_stop_the_run(spark, tmp_path):
    land(tmp_path, "2024-01-01", "a.csv", "a,b,c\n1,2,3\n")
    ingest = EvolvingIngest(spark, str(tmp_path), str(tmp_path / "w"), "orders", {}, most_columns=2)
    try:
        ingest.run()
    except Exception as error:
        assert "more than 2 columns" in str(error)
    else:
        raise AssertionError("the run went on")
    assert ingest.rows().isEmpty()
