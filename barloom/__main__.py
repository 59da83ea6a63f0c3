from barloom.cli import main

main()
