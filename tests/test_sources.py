"""Source round trips on the real tables, and results that do not depend on partitioning."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kiln.operators import readings as R
from kiln.operators import spans as S
from kiln.plans import meter, usage
from kiln.sources.files import read_csv, read_documents, write_csv
from kiln.sources.tables import ANNOTATED_DOCUMENT, WEB_PAGES, read_table


def _rows(df):
    """Rows in a stable order; floats to 12 significant digits, since double sums depend on order."""
    rows = (tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in r) for r in df.collect())
    return sorted(rows, key=repr)


def test_pages_round_trip_through_multiline_csv(spark, odd, tmp_path):
    pages = read_table(spark, odd, "web_pages")
    path = write_csv(pages, str(tmp_path / "pages"), header=True)
    back = read_csv(spark, path, WEB_PAGES, header=True, multiline=True)
    assert _rows(back) == _rows(pages)
    assert back.where(F.col("html").contains("\n")).count() > 0


@pytest.mark.parametrize("rows", [0, 5000])
def test_single_csv_is_in_order_and_written_in_parallel(spark, tmp_path, rows):
    numbers = spark.range(rows).select((F.col("id") * 7919 % 5000).alias("n"), F.lit('a "quoted", text').alias("odd, name"))
    path = write_csv(numbers.repartition(6).orderBy("n"), str(tmp_path / "out"), single_file=True)
    file, = (tmp_path / "out").glob("*.csv")
    lines = file.read_text().splitlines()
    assert lines[0] == 'n,"odd, name"' and [int(line.split(",")[0]) for line in lines[1:]] == list(range(rows))
    assert read_csv(spark, path, numbers.schema, multiline=True).where(F.col("odd, name") == 'a "quoted", text').count() == rows


def test_articles_round_trip_one_json_file_each(spark, sf, tmp_path):
    articles = read_table(spark, sf, "annotated_articles")
    folder = tmp_path / "articles"
    folder.mkdir()
    for row in articles.collect():
        doc = {"sentences": [s.asDict(recursive=True) for s in row.sentences],
               "mentions": None if row.mentions is None else [m.asDict() for m in row.mentions]}
        (folder / row.file_name).write_text(json.dumps(doc))
    loaded = read_documents(spark, str(folder / "*.json"), ANNOTATED_DOCUMENT)
    assert _rows(S.build_tokens(loaded)) == _rows(S.build_tokens(articles))


@pytest.mark.parametrize("partitions", [3, 17])
def test_results_do_not_depend_on_partitioning(spark, sf, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    base = {
        "gaps": _rows(meter.reading_gaps(spark, sf)),
        "hourly": _rows(R.hourly_means(read_table(spark, sf, "readings").repartition(5))),
        "peer": _rows(usage.peer_alerts(spark, sf)),
    }
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        assert _rows(meter.reading_gaps(spark, sf)) == base["gaps"]
        assert _rows(R.hourly_means(read_table(spark, sf, "readings").repartition(partitions))) == base["hourly"]
        assert _rows(usage.peer_alerts(spark, sf)) == base["peer"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
