"""Entry point for `python -m coldstore` and for spark-submit."""

from coldstore.cli import main

if __name__ == "__main__":
    main()
