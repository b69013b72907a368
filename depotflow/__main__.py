"""Entry point for ``python -m depotflow`` and ``spark-submit``."""

from depotflow.cli import main

if __name__ == "__main__":
    main()
