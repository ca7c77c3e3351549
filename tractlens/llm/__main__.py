"""``python -m tractlens.llm JOB --data-dir FOLDER [options]``."""

import sys

from tractlens.cli import main
from tractlens.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
