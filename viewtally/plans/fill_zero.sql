{{filled_store}}
