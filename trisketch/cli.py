"""Count triangles in edge files, sketch streams of integers, and run the built-in jobs."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from itertools import islice

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from trisketch import programs
from trisketch.functions.hashing import DEFAULT_PRIME
from trisketch.functions.interval import Interval
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.operators.estimates import MODES
from trisketch.plans.catalog import JOBS
from trisketch.session import build_session
from trisketch.streaming.prefix import DEFAULT_THRESHOLD

_PAGE_ROWS = 1_000


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 on query failure, 2 on invalid arguments or input."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        print(f"trisketch: {exc}", file=sys.stderr)
        return 2
    except (AnalysisException, StreamingQueryException) as exc:
        # Strip the full query plan, which Spark appends after this delimiter.
        print(f"trisketch: {exc}".split("\n=== ")[0], file=sys.stderr)
        return 1
    return 0


def _compare_estimators(args: argparse.Namespace) -> None:
    """Compare the median node-coloring triangle estimate with the edge-partition estimate."""
    _print_settings(args, "path", "seed")
    _print_rows(
        programs.compare_triangle_estimators(
            _spark(), args.colors, args.repetitions, args.path, args.seed, args.prime
        )
    )


def _triangle_report(args: argparse.Namespace) -> None:
    """Count the triangles in edge files exactly, or estimate them by node coloring."""
    _print_settings(args, "path", "seed")
    _print_rows(
        programs.triangle_report(
            _spark(),
            args.colors,
            args.repetitions,
            args.mode,
            args.path,
            args.seed,
            args.prime,
        )
    )


def _shuffle_file(args: argparse.Namespace) -> None:
    """Write a file's lines in random order to a new directory."""
    programs.shuffle_file(_spark(), args.source, args.target, args.seed)


def _frequency_report(args: argparse.Namespace) -> None:
    """Consume a text stream of integers and report exact and sketch-estimated frequencies."""
    spec = SketchSpec.seeded(args.depth, args.width, args.seed, args.prime)
    report_args = (spec, Interval(args.left, args.right), args.k)
    job_options = {"threshold": args.threshold, "state_dir": args.state_dir}
    if args.socket:
        job = programs.socket_frequency_report(
            _spark(), *args.socket, *report_args, **job_options
        )
    else:
        source_options = {
            "files_per_batch": args.files_per_batch,
            "follow": args.follow,
        }
        job = programs.folder_frequency_report(
            _spark(), args.folder, *report_args, **job_options, **source_options
        )
    _print_settings(args, "depth", "width", "left", "right", "k", "threshold", "seed")
    _print_rows(job.report())
    _print_rows(job.listing())


def _run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on a directory of Parquet tables."""
    job = JOBS[args.name]
    options = {
        name: vars(args)[name]
        for name in ("output_dir", "state_dir")
        if vars(args)[name]
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        flag = min(unsupported).replace("_", "-")
        raise ValueError(
            f"{args.name} has no use for --{flag}; --save keeps its result"
        )
    result_df = job(_spark(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _print_rows(result_df)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in sorted(JOBS.items()):
        print(f"{name}\n    {job.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trisketch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    compare_parser = add_command("compare-estimators", _compare_estimators)
    report_parser = add_command("triangle-report", _triangle_report)
    for subparser in (compare_parser, report_parser):
        subparser.add_argument(
            "colors", type=int, help="more colors are faster and less accurate"
        )
        subparser.add_argument(
            "repetitions", type=int, help="runs to take the median of"
        )
        if subparser is report_parser:
            subparser.add_argument("mode", choices=MODES)
        subparser.add_argument(
            "path", help="a file or folder with one src,dst per line"
        )

    shuffle_parser = add_command("shuffle-file", _shuffle_file)
    shuffle_parser.add_argument("source")
    shuffle_parser.add_argument("target")

    stream_parser = add_command("frequency-report", _frequency_report)
    stream_parser.add_argument("depth", type=int, help="rows of the count sketch")
    stream_parser.add_argument("width", type=int, help="counters in each row")
    stream_parser.add_argument("left", type=int, help="smallest item of interest")
    stream_parser.add_argument("right", type=int, help="largest item of interest")
    stream_parser.add_argument(
        "k", type=int, help="top items to assess; listed if at most 20"
    )
    source_group = stream_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folder", help="a folder of text files with one integer per line"
    )
    source_group.add_argument("--socket", type=_parse_address, metavar="HOST:PORT")
    stream_parser.add_argument(
        "--threshold", type=int, default=DEFAULT_THRESHOLD, help="items to read"
    )
    stream_parser.add_argument(
        "--state-dir", help="keep the state here, to resume later"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="default: by size and threshold"
    )
    stream_parser.add_argument(
        "--follow", action="store_true", help="wait for more files"
    )

    for subparser in (compare_parser, report_parser, shuffle_parser, stream_parser):
        subparser.add_argument("--seed", type=int, default=programs.DEFAULT_SEED)
    for subparser in (compare_parser, report_parser, stream_parser):
        hash_group = subparser.add_mutually_exclusive_group()
        hash_group.add_argument(
            "--prime", type=int, default=DEFAULT_PRIME, help="the hashes' modulus"
        )
        hash_group.add_argument(
            "--wide",
            dest="prime",
            action="store_const",
            const=None,
            help="hash all 64 bits",
        )

    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--save", help="write the result as Parquet to this new folder"
    )
    job_parser.add_argument(
        "--output-dir", help="where a job that stores tables or files keeps them"
    )
    job_parser.add_argument(
        "--state-dir", help="where a streaming job keeps its state, to resume later"
    )
    add_command("jobs", _list_jobs)
    return parser


def _parse_address(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    if not host or not port.isdecimal():
        raise argparse.ArgumentTypeError(f"expected HOST:PORT, got {text!r}")
    return host, int(port)


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _print_settings(args: argparse.Namespace, *names: str) -> None:
    print(", ".join(f"{name} = {vars(args)[name]}" for name in names))


def _print_rows(df: DataFrame) -> None:
    """Print all rows in pages to avoid holding the full result in driver memory."""
    rows, page = df.toLocalIterator(), [df.columns]
    while page := page + [list(map(str, row)) for row in islice(rows, _PAGE_ROWS)]:
        widths = [max(map(len, column)) for column in zip(*page)]
        for cells in page:
            print("|", " | ".join(map(str.rjust, cells, widths)), "|")
        page = []
