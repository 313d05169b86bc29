from loomstat.cli import main

main()
