"""Written tables: jobs that finish at the same time are all recorded, and a changed source is noticed."""

from concurrent.futures import ThreadPoolExecutor

from tessera.sources.tables import read_latest, source_state, stored_table, write_table


def test_tables_written_at_once_are_all_found(spark):
    names = [f"written_at_once_{i}" for i in range(8)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda name: write_table(spark.range(3), name), names))
    assert [read_latest(spark, name).count() for name in names] == [3] * 8
    write_table(spark.range(5), names[0])
    assert read_latest(spark, names[0]).count() == 5
    assert read_latest(spark, "never_written") is None


def test_a_stored_table_is_read_until_its_sources_or_settings_change(spark, tmp_path):
    built = []

    def table(settings=None):
        state = source_state(spark, str(tmp_path), ["numbers"], settings)

        def build():
            built.append(state)
            return write_table(spark.read.parquet(f"{tmp_path}/numbers.parquet"), f"copy_of_{tmp_path.name}", state=state)

        return stored_table(spark, f"copy_of_{tmp_path.name}", state, build).count()

    spark.range(4).write.parquet(f"{tmp_path}/numbers.parquet")
    assert [table(), table(), len(built)] == [4, 4, 1]
    spark.range(3).write.mode("append").parquet(f"{tmp_path}/numbers.parquet")
    assert [table(), table(), len(built)] == [7, 7, 2]
    assert [table("other"), table(), len(built)] == [7, 7, 3]
