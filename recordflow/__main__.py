"""``python -m recordflow <module>.<job> <folder> <output>``: run one job (see ``recordflow.cli``)."""

from recordflow.cli import main

main()
