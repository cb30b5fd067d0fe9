"""Run a job with `python -m kumopost`."""

from kumopost.cli import main

if __name__ == "__main__":
    main()
