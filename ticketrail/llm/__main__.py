"""Run a corpus job from the command line: `python -m ticketrail.llm JOB CORPUS_DIR [--output DIR]`."""

import argparse
import inspect
from collections.abc import Sequence

from ticketrail.llm import jobs
from ticketrail.session import build_session
from ticketrail.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and show or write its result."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    }
    parser = argparse.ArgumentParser(
        prog="ticketrail.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of those below"
    )
    parser.add_argument("corpus_dir", help="the folder with the corpus tables")
    parser.add_argument(
        "--output",
        help="where to write; the job's rows go to results/<job> instead of the screen",
    )
    args = parser.parse_args(argv)

    spark = build_session(f"ticketrail {args.job}")
    job = jobs_by_name[args.job]
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, args.corpus_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(
            Outputs(spark, args.output, args.corpus_dir).new_version(
                f"results/{args.job}"
            )
        )
    else:
        result_df.show()


if __name__ == "__main__":
    main()
