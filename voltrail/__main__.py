"""Entry point for `python -m voltrail` and for spark-submit."""

from voltrail.cli import main

if __name__ == "__main__":
    main()
