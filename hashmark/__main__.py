"""Entry point for `python -m hashmark` and spark-submit."""

from hashmark.cli import main

if __name__ == "__main__":
    main()
