"""Entry point for running the CLI with `python -m tallygate` or `spark-submit`."""

from tallygate.cli import main

if __name__ == "__main__":
    main()
