"""Run a job with ``python -m lotwatch`` or with ``spark-submit``."""

from lotwatch.cli import main

if __name__ == "__main__":
    main()
