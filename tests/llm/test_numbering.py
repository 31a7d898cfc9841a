import pytest

from tessera.llm.lines import delete_repeated_lines
from tessera.llm.repeats import remove_repeats
from tests.llm.helpers import docs


@pytest.mark.parametrize("remove, column", [(delete_repeated_lines, "lines_removed"), (remove_repeats, "removed")])
def test_copies_are_removed_from_their_own_texts_however_files_are_split(spark, tmp_path, remove, column):
    passage = "\n".join(f"line {i} of a passage" for i in range(20))
    rows = [(i, passage if i % 5 == 0 else f"text {i}") for i in range(40)]
    docs(spark, rows).repartition(8, "doc_id").write.parquet(str(tmp_path / "documents"))
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        found = remove(spark.read.parquet(str(tmp_path / "documents")))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    changed = {r["doc_id"] for r in found.collect() if r[column]}
    assert changed == {i for i in range(0, 40, 5)} - ({0} if column == "lines_removed" else set())
