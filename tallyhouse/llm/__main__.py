"""CLI for the corpus operators: ``python -m tallyhouse.llm STEP INPUT OUTPUT``."""

import argparse
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.html_text import with_visible_text
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.licenses import with_licenses
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.pii import redact_personal_data
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.syncmers import with_fingerprint
from tallyhouse.llm.token_ids import token_pieces
from tallyhouse.llm.toxicity import fit_toxicity, with_toxicity
from tallyhouse.llm.warc import write_archives
from tallyhouse.session import build_session


class Step(NamedTuple):
    """An operator applied to an input table and any additional tables listed in ``needs``."""

    summary: str
    operator: Callable[..., DataFrame]
    needs: tuple[str, ...] = ()


def _score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return with_toxicity(docs, fit_toxicity(docs, labels))


def _pack(docs: DataFrame) -> DataFrame:
    return assemble_sequences(pack_pieces(token_pieces(docs)))


STEPS = {
    "extract-text": Step("add each page's visible text", with_visible_text),
    "scan-licenses": Step("add each document's licences", with_licenses),
    "fingerprint": Step("add each document's fingerprint", with_fingerprint),
    "score-toxicity": Step(
        "add scores and toxic passages", _score_toxicity, ("labels",)
    ),
    "deduplicate": Step(
        "keep one of each group of near duplicates", drop_near_duplicates
    ),
    "remove-repeats": Step(
        "cut out passages that occur more than once", remove_repeats
    ),
    "decontaminate": Step(
        "drop documents that leak test items", drop_contaminated, ("benchmark",)
    ),
    "redact": Step("replace personal data by placeholders", redact_personal_data),
    "pack": Step("turn documents into sequences of 1,024 token ids", _pack),
    "archive": Step("write pages as WARC files", write_archives),
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the step name and its input and output paths."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description="Corpus steps."
    )
    subparsers = parser.add_subparsers(dest="step", required=True, metavar="STEP")
    for name, step in STEPS.items():
        subparser = subparsers.add_parser(
            name, help=step.summary, description=step.summary
        )
        for table in ("input", *step.needs):
            subparser.add_argument(table, help="Parquet file or folder")
        subparser.add_argument("output", help="new folder for the result")
    return parser.parse_args(argv)


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    """Apply one step and write its result."""
    step = STEPS[args.step]
    tables = [
        spark.read.parquet(getattr(args, name)) for name in ("input", *step.needs)
    ]
    if step.operator is write_archives:
        write_archives(*tables, args.output)
    else:
        step.operator(*tables).write.parquet(args.output)


if __name__ == "__main__":
    run(parse_args(), build_session("tallyhouse corpus step"))
