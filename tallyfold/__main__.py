"""CLI entry point for `python -m tallyfold` and `spark-submit tallyfold/__main__.py`."""

from tallyfold.cli import main

if __name__ == "__main__":
    main()
