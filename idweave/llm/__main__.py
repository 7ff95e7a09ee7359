"""Run a text job from the command line: ``python -m idweave.llm JOB DATA_DIR --out-dir OUT``."""

from idweave.cli import main
from idweave.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
