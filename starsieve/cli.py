"""Command-line interface with one subcommand per batch job."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsieve.functions.vectors import numbered
from starsieve.jobs import loading
from starsieve.jobs.cluster_geometry import measure_clusters
from starsieve.jobs.cluster_mixture import apply_mixture, separate_objects
from starsieve.jobs.interference_filter import filter_interference
from starsieve.jobs.object_discovery import discover_objects
from starsieve.jobs.object_reconstruction import reconstruct_objects
from starsieve.jobs.orbit_regression import score_files, train_from_files
from starsieve.jobs.plate_gap_fill import fill_plate_gaps
from starsieve.jobs.plate_isotherms import trace_isotherms
from starsieve.jobs.pulsar_search import search_pulsar
from starsieve.jobs.pulsar_timing import time_pulsars
from starsieve.jobs.regressor_selection import select_regressor
from starsieve.jobs.source_catalog import build_catalog, update_catalog
from starsieve.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Argument names match job parameters, and omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="starsieve", description="Spark jobs for scientific measurements."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job: Callable[..., object], strict: bool = True, **inputs: str
    ) -> Callable:
        summary = job.__doc__.splitlines()[0].replace("`", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for parameter, help_text in inputs.items():
            subparser.add_argument(parameter, help=help_text)
        subparser.add_argument("output", help="a new folder for the results")
        if strict:
            subparser.add_argument(
                "--strict",
                action="store_true",
                help="fail on input that would be quarantined",
            )
        return subparser.add_argument

    archive_help = "a Parquet table of detections"
    for add_arg in (
        add_job("pulsar-search", search_pulsar, path="detection files"),
        add_job("pulsar-timing", time_pulsars, strict=False, path=archive_help),
        add_job("catalog-build", build_catalog, strict=False, path=archive_help),
        add_job(
            "catalog-update",
            update_catalog,
            catalog="the output of catalog-build",
            path="new detection files",
        ),
    ):
        add_arg("--position-tolerance", type=float, help="in degrees (default 0.2)")
        add_arg("--frequency-tolerance", type=float, help="in MHz (default 0.2)")

    add_arg = add_job(
        "interference-filter", filter_interference, strict=False, path=archive_help
    )
    add_arg(
        "--factor",
        type=int,
        help="how many times its neighbours' sky patches make a channel suspect (default 10)",
    )

    add_geometry_arg = add_job(
        "cluster-geometry", measure_clusters, path="comma-separated point files"
    )
    add_geometry_arg("-k", type=int, help="the number of clusters (default 6)")
    for add_arg in (
        add_geometry_arg,
        add_job(
            "object-discovery", discover_objects, path="comma-separated point files"
        ),
    ):
        add_arg(
            "--dim", type=int, help="the coordinates per point, at least 3 (default 6)"
        )
        add_arg(
            "--limits",
            type=_parse_axis_limits,
            help="the highest value on each leading axis (default 90,90,90)",
        )
        add_arg("--seed", type=int, help="(default 888)")

    points_help = "a Parquet table of points"
    centers_help = "a Parquet table of centres"
    add_reconstruction_arg = add_job(
        "object-reconstruction",
        reconstruct_objects,
        path="point files",
        centers_path=centers_help,
    )
    add_reconstruction_arg(
        "--limits",
        type=_parse_axis_limits,
        help="the highest value on each leading axis (default 90,90,90)",
    )
    add_mixture_arg = add_job(
        "cluster-mixture",
        separate_objects,
        strict=False,
        path=points_help,
        centers_path=centers_help,
    )
    add_mixture_arg(
        "--start-variance", type=float, help="of each part on each axis (default 25)"
    )
    for add_arg in (add_reconstruction_arg, add_mixture_arg):
        add_arg("--center-set", help="the set to take, if the table holds several")
    add_job(
        "apply-mixture",
        apply_mixture,
        strict=False,
        mixture_path="a saved mixture",
        path=points_help,
    )

    add_arg = add_job(
        "orbit-regression",
        train_from_files,
        features_path="CSV inputs",
        targets_path="CSV outputs",
    )
    add_arg("--epochs", type=int, help="(default 1000)")
    add_arg("--batch-size", type=int, help="(default 5000)")
    add_arg(
        "--validation-share",
        type=float,
        help="the share of rows, at the end, to hold out (default 0.01)",
    )
    add_arg(
        "--progress",
        help="a folder to save the state of training to, and to resume it from",
    )
    add_arg(
        "--n-inputs",
        type=int,
        help="the numbers in a row of inputs (default: as many as all rows have)",
    )
    add_arg("--n-outputs", type=int, help="the numbers in a row of outputs (likewise)")

    add_arg = add_job(
        "regressor-selection",
        select_regressor,
        strict=False,
        path="a Parquet table of orbit examples",
    )
    add_arg(
        "--depths",
        type=int,
        nargs="+",
        help="the numbers of hidden layers to try (default 2 5 10)",
    )
    add_arg("--folds", type=int, help="(default 3)")
    add_arg("--epochs", type=int, help="(default 100)")

    add_arg = add_job(
        "plate-gap-fill",
        fill_plate_gaps,
        strict=False,
        path="a Parquet table of plate cells",
    )
    add_arg("--max-sweeps", type=int, help="(default 50)")
    add_arg(
        "--tol",
        type=float,
        help="the largest change at which a grid has settled (default 0.01)",
    )

    add_arg = add_job(
        "plate-isotherms",
        trace_isotherms,
        strict=False,
        path="a Parquet table of plate cells",
    )
    add_arg(
        "--levels",
        type=float,
        nargs="+",
        help="the temperatures to trace (default 10 20 ... 90)",
    )

    add_job(
        "score-files", score_files, network_path="a saved network", path="CSV inputs"
    )
    add_job("load-signals", loading.load_signal_files, path="detection files")
    add_job("load-points", loading.load_point_files, path="comma-separated point files")
    add_job(
        "load-matrix", loading.load_matrix_files, path="headerless numeric CSV files"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    result = options.pop("job")(spark or build_session(), **options)
    (result if isinstance(result, DataFrame) else result.records).show(truncate=False)


def _parse_axis_limits(text: str) -> dict[str, float]:
    limits = [float(limit) for limit in text.split(",") if limit]
    return dict(zip(numbered("x", len(limits)), limits))
