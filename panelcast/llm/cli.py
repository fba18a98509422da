"""Command-line interface: ``python -m panelcast.llm <job> --input <folder> --output <folder>``."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from panelcast.llm import (
    contamination,
    language,
    licenses,
    lines,
    neighbours,
    pii,
    pii_examples,
    queries,
    simhash,
    substrings,
    toxicity,
)
from panelcast.llm.tables import read_table
from panelcast.session import get_session

TableReader = Callable[[str], DataFrame]


def _identify_language(read: TableReader) -> DataFrame:
    """Add each document's language, learned from those that have a lang."""
    docs = read("documents")
    return language.identify_language(docs, language.fit_language_model(docs))


def _drop_near_duplicates(read: TableReader) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(read("documents"))


def _redact_pii(read: TableReader) -> DataFrame:
    """Mask personal data in the documents."""
    docs = read("documents")
    return pii.redact_pii(
        docs,
        pii.fit_pii_model(pii_examples.generate_synthetic_examples(docs.sparkSession)),
    )


def _tokenize(read: TableReader) -> DataFrame:
    """Encode the documents with the vocabulary in TOKENIZER_DIR."""
    return queries.tokenize_documents(read("documents"))


def _remove_repeats(read: TableReader) -> DataFrame:
    """Add each document's text without the passages that an earlier one has."""
    return substrings.remove_repeats(read("documents"))


def _drop_shared_lines(read: TableReader) -> DataFrame:
    """Remove lines that many documents share."""
    docs = read("documents")
    return lines.drop_shared_lines(docs, lines.build_line_index(docs))


def _find_contamination(read: TableReader) -> DataFrame:
    """Mark where documents repeat benchmark items."""
    return contamination.find_contamination(read("documents"), read("benchmark"))


def _scan_licenses(read: TableReader) -> DataFrame:
    """Add the licences that each document names or quotes."""
    return licenses.scan_licenses(read("documents"))


def _score_toxicity(read: TableReader) -> DataFrame:
    """Add each document's chance of being toxic, learned from the labels, and the evidence."""
    docs = read("documents")
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, read("labels"))
    )


def _find_neighbours(read: TableReader) -> DataFrame:
    """List the five nearest neighbours of every embedding."""
    vectors = read("embeddings")
    return neighbours.search(neighbours.build_vector_index(vectors), vectors)


JOBS: dict[str, Callable[[TableReader], DataFrame]] = {
    "identify-language": _identify_language,
    "drop-near-duplicates": _drop_near_duplicates,
    "redact-pii": _redact_pii,
    "tokenize": _tokenize,
    "remove-repeats": _remove_repeats,
    "drop-shared-lines": _drop_shared_lines,
    "find-contamination": _find_contamination,
    "scan-licenses": _scan_licenses,
    "score-toxicity": _score_toxicity,
    "find-neighbours": _find_neighbours,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--input", required=True, help="the folder of corpus tables")
    io_parser.add_argument(
        "--output", required=True, help="a new folder for the result"
    )
    parser = argparse.ArgumentParser(
        "panelcast.llm", description="Prepare text with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparsers.add_parser(
            name, parents=[io_parser], help=job.__doc__, description=job.__doc__
        )
    args = parser.parse_args(argv)
    read = partial(read_table, get_session(), args.input)
    JOBS[args.job](read).write.parquet(args.output)
