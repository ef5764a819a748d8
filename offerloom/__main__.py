from offerloom.cli import main

main()
