"""CLI entry point for the corpus jobs: ``python -m fleetgauge.llm list`` and ``... run``."""

from fleetgauge.__main__ import main
from fleetgauge.llm.queries import JOBS

if __name__ == "__main__":
    main(queries={job.__name__: job for job in JOBS})
