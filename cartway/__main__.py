"""Entry point for ``python -m cartway`` and ``spark-submit cartway/__main__.py``."""

from cartway.cli import main

if __name__ == "__main__":
    main()
