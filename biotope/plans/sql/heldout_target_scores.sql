SELECT * FROM heldout
