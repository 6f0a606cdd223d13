"""Run one job from the command line: ``python -m coatcast JOB SOURCE [NAME=VALUE ...]``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from coatcast import plans, streaming
from coatcast.session import build_session


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in the job packages whose first parameters are ``spark`` and ``source``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    jobs[name] = function
    return jobs


def parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    jobs_help = "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "coatcast",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "source", help="a folder of tables, or the output of an earlier job"
    )
    parser.add_argument(
        "settings",
        nargs="*",
        type=parse_setting,
        metavar="NAME=VALUE",
        help="such as output=/a/b",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the returned rows as a new Parquet table"
    )
    args = parser.parse_args(argv)
    job = jobs[args.job]
    settings = dict(args.settings)
    supported = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(settings.keys() - set(supported)):
        parser.error(
            f"{args.job} has no setting {', '.join(unknown)}; it has: {', '.join(supported) or 'none'}"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("coatcast").setLevel(logging.INFO)
    result_df = job(build_session(), args.source, **settings)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
