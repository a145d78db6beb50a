"""Entry point for ``python -m feedweir`` and ``spark-submit feedweir/__main__.py``."""

from feedweir.cli import main

if __name__ == "__main__":
    main()
