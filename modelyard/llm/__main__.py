"""Command-line interface: ``python -m modelyard.llm JOB DATA_DIR [--result PATH]``."""

from modelyard import cli
from modelyard.llm import queries

cli.main(jobs=cli.get_module_jobs(queries))
