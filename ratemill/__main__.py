"""CLI entry point for ``python -m ratemill`` and ``spark-submit``."""

from ratemill.cli import main

if __name__ == "__main__":
    main()
