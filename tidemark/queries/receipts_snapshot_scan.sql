-- Every row and column of the receipts snapshot, as stored.
SELECT * FROM receipts
