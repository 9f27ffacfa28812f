"""Run a corpus job: ``python -m tasteloom.llm JOB --data FOLDER --output FOLDER``."""

from tasteloom import cli
from tasteloom.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
