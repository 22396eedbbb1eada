"""Entry point for ``python -m packhouse`` and spark-submit."""

from packhouse.cli import main

if __name__ == "__main__":
    main()
