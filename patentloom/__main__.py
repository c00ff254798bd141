"""Entry point for `python -m patentloom` and `spark-submit`."""

from patentloom.cli import main

if __name__ == "__main__":
    main()
