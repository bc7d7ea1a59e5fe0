from parcelbook.cli import main

main()
