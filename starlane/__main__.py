"""Entry point for `python -m starlane` and for `spark-submit`."""

from starlane.cli import main

if __name__ == "__main__":
    main()
