"""Alphabets, common given names and surname suffixes for each writing script."""

from typing import NamedTuple


class Script(NamedTuple):
    """Name data for a script. By gender, `endings` holds suffixes for synthetic surnames and `marks` those indicating gender."""

    consonants: str
    vowels: str
    given: dict[str, str]
    endings: dict[str, str]
    marks: dict[str, str]


FEMALE = "female"
MALE = "male"
UNMARKED = "unmarked"

SCRIPTS = {
    "Latin": Script(
        consonants="bcdfghjklmnprstvwz",
        vowels="aeiou",
        given={
            FEMALE: "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah "
            "Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia "
            "Priya Sarah Sofia Sophie Susan Ursula",
            MALE: "Ahmed Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier John José "
            "Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Mohammed Paul Peter Pierre Richard "
            "Robert Stefan Thomas William Wolfgang",
        },
        endings={UNMARKED: "berg ford ley mann nez ston ton ville"},
        marks={},
    ),
    "Cyrillic": Script(
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        given={
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей",
        },
        endings={
            FEMALE: "кова лина нская рова",
            MALE: "ков лин нский ров",
            UNMARKED: "вич ненко чук",
        },
        marks={FEMALE: "ова ева ина ская", MALE: "ов ев ин ский"},
    ),
    "Greek": Script(
        consonants="βγδζκλμνπρτφ",
        vowels="αειο",
        given={
            FEMALE: "Αικατερίνη Άννα Βασιλική Γεωργία Ελένη Μαρία Σοφία",
            MALE: "Ανδρέας Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Πέτρος",
        },
        endings={
            FEMALE: "δάκη λίδου πούλου",
            MALE: "δάκης λίδης πουλος",
            UNMARKED: "ζόγλου τσόγλου",
        },
        marks={FEMALE: "η ου", MALE: "ας ης ος"},
    ),
}

# Titles that precede a name.
HONORIFICS = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra"
)
