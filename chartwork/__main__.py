"""Entry point for ``python -m chartwork`` and ``spark-submit``."""

from chartwork.cli import main

if __name__ == "__main__":
    main()
