"""CLI entry point. Run `python -m crowdgauge`, or pass this file to `spark-submit`."""

from crowdgauge.cli import main

if __name__ == "__main__":
    main()
