"""Run a corpus job with `python -m kumopost.llm`."""

from kumopost.cli import main
from kumopost.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
