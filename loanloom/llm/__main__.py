"""Run one corpus job on a folder of Parquet tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from loanloom.llm import jobs
from loanloom.session import build_session

_JOBS = {
    job.__name__: job
    for job in (
        jobs.toxicity,
        jobs.language_id,
        jobs.minhash_dedup,
        jobs.suffix_array_dedup,
        jobs.lm_scoring,
        jobs.token_counts,
        jobs.embedding_dedup,
        jobs.nearest_neighbours,
        jobs.source_mixing,
        jobs.best_fit_packing,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Cluster settings come from ``spark-submit`` or Spark's defaults."""
    parser = argparse.ArgumentParser(prog="loanloom.llm", description=__doc__)
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    _JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
