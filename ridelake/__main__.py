"""Run with ``python -m ridelake``, or pass this file to ``spark-submit``."""

from ridelake.cli import main

if __name__ == "__main__":
    main()
