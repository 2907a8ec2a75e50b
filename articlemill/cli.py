"""Run a job on a data root. The five pipeline steps and two end-to-end jobs have short aliases."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from articlemill.catalog import JOBS, get_job_description
from articlemill.functions.vocabulary import Vocabulary
from articlemill.runtime.session import build_session

JOB_ALIASES = {
    "count_tokens_job": "count",
    "count_heldout_tokens_job": "count-heldout",
    "filter_articles_job": "select",
    "split_articles_job": "split",
    "basic_corpus_job": "release",
    "profile_articles_job": "profile",
    "profile_sections_job": "profile-sections",
    "build_corpus_job": "build",
    "build_and_profile_job": "build-and-profile",
}


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of at least 1"
        )
    return int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


#: Job parameters exposed as CLI options. Each subcommand gets only those its job accepts.
_OPTIONS = {
    "output_root": {
        "metavar": "FOLDER",
        "help": "where to write (default: the data root)",
    },
    "partitions": {"type": _count, "help": "deal the input out to this many tasks"},
    "budget": {"type": _count, "help": "most tokens in a body (default: %(default)s)"},
    "limit": {"type": _count, "help": "most rows to keep (default: %(default)s)"},
    "seed": {"type": int, "help": "seed of the random order (default: %(default)s)"},
    "fraction": {
        "type": float,
        "help": "share of the rows to take (default: %(default)s)",
    },
    "shards": {"type": _count, "help": "number of shards (default: %(default)s)"},
    "batches": {
        "type": _count,
        "help": "batches to divide new input into (default: %(default)s)",
    },
    "state_partitions": {
        "type": _count,
        "help": "parts of the state, fixed by the first start",
    },
    "bin_width": {"type": _count, "help": "tokens per bin (default: %(default)s)"},
    "by_row": {"action": "store_true", "help": "place the rows of one id separately"},
    "single_file": {
        "action": "store_true",
        "help": "also deliver each output as one file",
    },
    "unigram_file": {
        "metavar": "FILE",
        "help": "a unigram .model or tokenizer.json of your own",
    },
    "text_column": {"help": "column with the text (default: %(default)s)"},
    "summary_column": {"help": "column with the summary (default: %(default)s)"},
    "section_filter": {
        "action": argparse.BooleanOptionalAction,
        "help": "count only the section kinds that each split may use",
    },
}

_MAX_DISPLAY_ROWS = 120


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    pair_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    parameters = inspect.signature(job).parameters
    subparser.set_defaults(job=job)
    subparser.add_argument("data_root", help="folder that holds the input")
    for option, option_kwargs in _OPTIONS.items():
        if option in parameters:
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, default=parameters[option].default, **option_kwargs
            )
    if "vocabularies" in parameters:
        subparser.set_defaults(vocabularies=parameters["vocabularies"].default)
        subparser.add_argument(
            "--vocabulary",
            metavar="NAME=FILE",
            help="tokenizer file for led, px or p",
            **pair_kwargs,
        )
        subparser.add_argument(
            "--by-word",
            action="store_true",
            help="no token of these files spans two words",
        )
        subparser.add_argument(
            "--own-marks",
            action="store_true",
            help="take marks and special strings from these files (model_token_counts does)",
        )
        subparser.add_argument(
            "--pattern", help="how the model of a .tiktoken file divides text"
        )
    subparser.add_argument(
        "--result", metavar="FOLDER", help="new Parquet folder for the result"
    )
    subparser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **pair_kwargs
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("articlemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        aliases = [JOB_ALIASES[name]] if name in JOB_ALIASES else []
        help_kwargs = {
            "help": get_job_description(job),
            "description": inspect.getdoc(job),
        }
        _add_arguments(subparsers.add_parser(name, aliases=aliases, **help_kwargs), job)
    return parser


def _apply_vocabulary_files(
    vocabularies: Sequence[Vocabulary],
    files: list[tuple[str, str]],
    by_word: bool,
    pattern: str | None,
    use_file_special_tokens: bool,
) -> list[Vocabulary]:
    by_name = {vocabulary.name: vocabulary for vocabulary in vocabularies}
    for name, file in files:
        if name not in by_name:
            raise ValueError(
                f"--vocabulary takes NAME=FILE with a name from {list(by_name)}"
            )
        by_name[name] = replace(
            by_name[name], file=file, by_word=by_word, pattern=pattern
        )
        if use_file_special_tokens or by_name[name].specials:
            by_name[name] = by_name[name].with_file(file, by_word, pattern)
    return list(by_name.values())


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``. If no output is written, show the first result rows."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    conf = dict(options.pop("conf"))
    writes_output = "output_root" in options
    if writes_output:
        options["output_root"] = options["output_root"] or options["data_root"]
    if "vocabularies" in options:
        overrides = [
            options.pop(key)
            for key in ("vocabulary", "by_word", "pattern", "own_marks")
        ]
        try:
            options["vocabularies"] = _apply_vocabulary_files(
                options["vocabularies"], *overrides
            )
        except ValueError as error:
            parser.error(str(error))

    result_df = job(build_session(conf=conf), **options)
    if result_path:
        result_df.write.parquet(result_path)
    elif not writes_output:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
