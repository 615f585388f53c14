-- uses: typed_patches
SELECT patch_seq, description, value, ts, derived, note FROM typed_patches
