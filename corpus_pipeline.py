"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage is checkpointed as Parquet in the shared scratch directory and read back by the next, so
losing an executor recomputes at most part of one stage. ``publish_stages`` persists the stages to
an output directory instead, so that a terminated job can resume; it is what this script runs.

Every stage processes texts without truncation, treats null text as empty, and returns an empty
table for empty input. All but the last preserve the input columns, including any extra ones.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import queries
from tillbook.llm.digest_index import DigestIndex
from tillbook.llm.frames import checkpoint_and_free_shuffles, releasing_shuffles
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.toxicity import drop_toxic
from tillbook.session import build_session
from tillbook.sources.publishing import OutputFolder, Release
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import fingerprint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Classification depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    A null id sorts lowest, and duplicate rows are reduced to one.
    """
    index = DigestIndex(spark, scratch_folder(spark, "digest-index"))
    return index.deduplicate(docs, delivery="documents")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Rows with no words or a null id are always kept. Rows that share an id count as one document.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the words.

    An upsampled document has one row per copy. A null source is treated as a separate source.
    """
    return queries.plan_default_mix(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row of the mix, then decode it so that the round trip can be audited.

    Returns one row per input row, including duplicates. An empty text has no tokens.
    """
    return queries.tokenize_and_verify(docs, store_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_and_free_shuffles(stage(spark, docs, sf_dir), name)
    return docs


def publish_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> Release:
    """Run all stages, publishing each result to ``output_dir`` as a table named after its stage.

    A rerun resumes after the last completed stage. If any documents or labels file has changed
    since the previous run, it restarts from the first stage.
    """
    input_paths = (f"{sf_dir}/{table}.parquet" for table in ("documents", "labels"))
    lineage = {"inputs": fingerprint(spark, *input_paths)}
    output = OutputFolder(spark, output_dir)
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        is_stale = output.current().notes != lineage
        if is_stale or name not in output.current():
            result_df = stage(spark, docs, sf_dir)
            with output.publishing(lineage, from_scratch=is_stale) as draft:
                with releasing_shuffles(spark):
                    draft.replace(name, result_df)
        docs = output.current().read(name)
    return output.current()


def main(argv: list[str] | None = None) -> None:
    """Run ``publish_stages`` from the command line and print each stage's row count and paths."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to publish the stages in"
    )
    args = parser.parse_args(argv)
    release = publish_stages(build_session(), args.data, args.output)
    for name, _ in STAGES:
        print(f"{name}: {release.read(name).count()} rows in", *release.paths(name))


if __name__ == "__main__":
    main()
