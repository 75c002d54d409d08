-- uses: store_prelude
SELECT * FROM store
