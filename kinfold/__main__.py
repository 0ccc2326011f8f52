"""Entry point for ``python -m kinfold`` and ``spark-submit kinfold/__main__.py``."""

from kinfold.cli import main

if __name__ == "__main__":
    main()
