"""CLI for running individual corpus operators: ``python -m tallyhouse.llm COMMAND``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries, warc
from tallyhouse.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
)
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.token_digests,
        queries.secret_findings,
        queries.source_mix,
        queries.nearest_embeddings,
        queries.embedding_duplicates,
        queries.text_duplicates,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """apply one operator to its whole table, and store the result as Parquet"""
    QUERIES[args.name](spark, args.source).write.parquet(args.output)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the pages as WARC files with a manifest"""
    warc.write_archives(queries.read_table(spark, args.source, "pages"), args.output)


def _fit_toxicity(spark: SparkSession, args: argparse.Namespace) -> None:
    """learn a toxicity model from the labels that aren't held out, and save it"""
    documents = queries.read_table(spark, args.source, "documents")
    fit_toxicity(documents, queries.training_labels(spark, args.source)).save(
        spark, args.output
    )


def _score_toxicity(spark: SparkSession, args: argparse.Namespace) -> None:
    """store each document's score by a saved model"""
    documents = queries.read_table(spark, args.source, "documents").select(
        "doc_id", "text"
    )
    ToxicityModel.load(spark, args.model).score(documents).drop("text").write.parquet(
        args.output
    )


def _count_tokens(spark: SparkSession, args: argparse.Namespace) -> None:
    """add a delivery of documents to the token totals in OUTPUT, once per batch id, and show the totals"""
    documents = queries.read_table(spark, args.source, "documents")
    rollup = TokenRollup(spark, args.output)
    counts = count_tokens(documents, queries.standard_vocabulary(), queries.TOKENIZER)
    rollup.commit(
        build_delete_deltas(counts) if args.withdraw else build_insert_deltas(counts),
        args.batch,
    )
    rollup.totals().show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--source", required=True, help="folder of the source tables"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
        return subparser

    add_command("query", _query).add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    add_command("archive", _archive)
    add_command("fit-toxicity", _fit_toxicity)
    add_command("score-toxicity", _score_toxicity).add_argument(
        "--model", required=True, help="output of fit-toxicity"
    )

    count_parser = add_command("count-tokens", _count_tokens)
    count_parser.add_argument(
        "--batch",
        required=True,
        type=int,
        help="an id above that of every earlier batch",
    )
    count_parser.add_argument(
        "--withdraw",
        action="store_true",
        help="take back documents that were added before",
    )
    return parser
