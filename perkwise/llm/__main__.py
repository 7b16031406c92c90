"""Run a corpus job from the command line: ``python -m perkwise.llm run simhash_groups --data DIR``."""

from perkwise.cli import main
from perkwise.llm.jobs import JOBS

main(jobs=JOBS)
