from mailframe.cli import main

main()
