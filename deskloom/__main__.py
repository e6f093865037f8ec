"""Run the CLI with `python -m deskloom` or `spark-submit deskloom/__main__.py`."""

from deskloom.cli import main

if __name__ == "__main__":
    main()
