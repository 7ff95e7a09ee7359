"""Entry point for ``python -m idweave`` and ``spark-submit``."""

from idweave.cli import main

if __name__ == "__main__":
    main()
