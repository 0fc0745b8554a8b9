"""Command-line interface: ``python -m tablewright <job> --option value ...``.

Each job's options are generated from its function signature, which keeps the two in sync.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from typing import Any, get_args, get_origin

from tablewright.plans import contest
from tablewright.plans.cars import listings, monthly_merge
from tablewright.plans.census import people
from tablewright.plans.flights import exports, routes, study
from tablewright.plans.heart import cleaning, preparation, selection, workflow
from tablewright.plans.outcome import JobResult
from tablewright.plans.passengers import features, survival
from tablewright.plans.wine import challenge, samples
from tablewright.plans.words import counting
from tablewright.session import start_session
from tablewright.streaming import cars, flights, heart, passengers, words

JOBS: dict[str, Callable[..., JobResult]] = {
    "best-classifier": contest.best_classifier,
    "heart-clean": cleaning.clean_and_profile,
    "heart-log-normality": cleaning.log_normality_report,
    "heart-prepare": preparation.prepare_with_rates,
    "heart-best-of-three": selection.best_of_three,
    "heart-tune": selection.enrich_and_tune,
    "heart-daily": workflow.daily_workflow,
    "heart-learn-repairs": heart.learn_repairs,
    "flights-load": exports.load_months,
    "flights-sample": exports.export_sample,
    "flights-sort": exports.export_sorted,
    "flights-study": study.run_study,
    "flights-routes": routes.compare_segments,
    "wine-clean": samples.clean_samples,
    "wine-split": samples.split_and_scale,
    "wine-load-database": samples.load_database,
    "wine-challenge": challenge.challenge_workflow,
    "passengers-load": features.load_lists,
    "passengers-fit": survival.fit_save_score,
    "passengers-tune": survival.tune_survival,
    "cars-audit": listings.audit_files,
    "cars-consolidate": listings.consolidate_files,
    "cars-merge": monthly_merge.merge_new_months,
    "census-enrich": people.expand_and_enrich,
    "words-count": counting.count_words,
    "stream-words": words.keep_word_counts,
    "stream-cars": cars.keep_catalog,
    "stream-flights": flights.keep_daily_delays,
    "stream-heart": heart.repair_arrivals,
    "stream-passengers": passengers.score_arrivals,
}


def build_job_kwargs(
    jobs: Mapping[str, Callable] = JOBS, program: str = "tablewright"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job and print its report as JSON."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="new folder for the result table, as Parquet",
        )
        subparser.add_argument(
            "--save-model",
            metavar="FOLDER",
            help="new folder for the model, if the job selects one",
        )
    return parser


def job_arguments(func: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Build keyword arguments for a job or its config dataclass from the parsed command-line arguments."""
    kwargs = {}
    for name, parameter in inspect.signature(func).parameters.items():
        if is_dataclass(parameter.annotation):
            kwargs[name] = parameter.annotation(
                **job_arguments(parameter.annotation, args)
            )
        elif name in args:
            kwargs[name] = getattr(args, name)
    return kwargs


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "tablewright",
) -> None:
    args = build_job_kwargs(jobs, program).parse_args(argv)
    job = jobs[args.job]
    result = job(start_session(f"tablewright {args.job}"), **job_arguments(job, args))
    print(json.dumps(result.report, indent=2))
    if args.save_result:
        result.table.write.parquet(args.save_result)
    if args.save_model:
        if result.model is None:
            raise SystemExit(f"{args.job} selects no model to save")
        result.model.save(args.save_model)


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        if is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif type_kwargs := _get_argparse_options(parameter.annotation):
            required = parameter.default is parameter.empty
            default_kwargs = (
                {}
                if required
                else {"default": parameter.default, "help": "default: %(default)s"}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                **type_kwargs,
                **default_kwargs,
            )


def _get_argparse_options(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` options for a type annotation, or None if the CLI does not support the type."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "*"}
    return next(
        (
            {"type": type_}
            for type_ in get_args(annotation) or [annotation]
            if type_ in (str, int, float)
        ),
        None,
    )
