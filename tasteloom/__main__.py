"""Entry point for ``python -m tasteloom`` and for ``spark-submit``."""

from tasteloom.cli import main

if __name__ == "__main__":
    main()
