"""Apply one corpus operator to Parquet files and write its full output: ``python -m mediaperf.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from mediaperf.llm.decontamination import drop_contaminated, find_contamination
from mediaperf.llm.line_dedup import without_boilerplate
from mediaperf.llm.lm_scoring import score_documents
from mediaperf.llm.packing import training_sequences
from mediaperf.llm.quality_rules import drop_low_quality
from mediaperf.llm.secret_scan import redact_secrets, scan_secrets
from mediaperf.llm.simhash import drop_near_duplicates
from mediaperf.llm.stored_model import score_with_model, train_model
from mediaperf.llm.substring_dedup import (
    remove_repeated_phrases,
    without_repeated_phrases,
)
from mediaperf.llm.suffix_dedup import remove_repeated_bytes, without_repeated_bytes
from mediaperf.llm.web_documents import pages_as_documents
from mediaperf.session import build_session

# Maps each command to its operator and input tables. Commands through ``redact`` output documents and can be chained.
CORPUS_COMMANDS = {
    "extract": (pages_as_documents, ["pages"]),
    "quality": (drop_low_quality, ["documents", "labels"]),
    "lines": (without_boilerplate, ["documents"]),
    "near-dedup": (drop_near_duplicates, ["documents"]),
    "phrases": (without_repeated_phrases, ["documents"]),
    "bytes": (without_repeated_bytes, ["documents"]),
    "decontaminate": (drop_contaminated, ["documents", "benchmark"]),
    "redact": (redact_secrets, ["documents"]),
    "phrase-spans": (remove_repeated_phrases, ["documents"]),
    "byte-spans": (remove_repeated_bytes, ["documents"]),
    "leaks": (find_contamination, ["documents", "benchmark"]),
    "secrets": (scan_secrets, ["documents"]),
    "score": (score_documents, ["documents"]),
    "train-model": (train_model, ["documents"]),
    "apply-model": (score_with_model, ["documents", "model"]),
    "pack": (training_sequences, ["documents"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m mediaperf.llm")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (operator, tables) in CORPUS_COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(operator).splitlines()[0]
        )
        for table in tables:
            subparser.add_argument(
                f"--{table}", required=True, help="Parquet file or folder"
            )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for param, default in _get_cli_defaults(operator).items():
            opts = (
                {"action": "store_true"}
                if default is False
                else {"type": str if default is None else type(default)}
            )
            subparser.add_argument(
                f"--{param.replace('_', '-')}",
                default=default,
                help="default: %(default)s",
                **opts,
            )

    args = parser.parse_args(argv)
    spark, (operator, tables) = (
        build_session(args.master),
        CORPUS_COMMANDS[args.command],
    )
    inputs = [spark.read.parquet(getattr(args, table)) for table in tables]
    operator(
        *inputs, **{name: getattr(args, name) for name in _get_cli_defaults(operator)}
    ).write.parquet(args.output)


def _get_cli_defaults(operator: Callable) -> dict[str, object]:
    """Return the defaults of the operator parameters that can be set from the command line."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(operator).parameters.items()
    }
    return {
        name: val
        for name, val in defaults.items()
        if isinstance(val, int | float | str) or name == "tokenizer"
    }


if __name__ == "__main__":
    main()
