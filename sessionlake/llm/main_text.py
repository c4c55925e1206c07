"""Extract the main text of web pages."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm import block_labels, html_blocks
from sessionlake.llm.page_samples import labelled_pages
from sessionlake.sources.tables import read_table

for _module in (block_labels, html_blocks):
    cloudpickle.register_pickle_by_value(_module)


def extract_main_text(pages: DataFrame, model: block_labels.BlockLabels, id_column: str = "page_id",
                      url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    The text holds the blocks that the model labels as main text, in page order,
    with an empty line between them.  A null or empty page, and one without main
    text, has an empty text.
    """
    chosen = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url"),
                          F.col(html_column).cast("string").alias("html"))
    cut, describe = html_blocks.blocks, block_labels.features

    def main(html: str | None) -> str:
        page = cut(html or "")
        return "\n\n".join(b.text for b, kept in zip(page, model.decode(describe(page))) if kept)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main(h) for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    kind = chosen.schema["page_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"page_id {kind}, url string, text string")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of ``pages`` and its length in characters."""
    model = block_labels.train_block_labels(labelled_pages())
    return extract_main_text(read_table(spark, tables_dir, "pages"), model) \
        .withColumn("n_chars", F.length("text").cast("long"))
